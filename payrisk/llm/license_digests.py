"""Digests, sizes and prefix checksums of the full texts of long licences, by SPDX identifier.

Each entry is the output of :func:`license_forms.long_license_forms` for the copy that Debian
installs. The GNU texts alone do not allow later versions, so they use the "-only" identifiers.
"""

LONG_LICENSES = {
    "Apache-2.0": (
        (
            "42043841ec44c0440eb124f834bd06a7eb86724df068bcc71ee5d0ad8eb29cec",
            8274,
            444598947,
        ),
        (
            "69fd658745607b1f32f68c807fe953c14a6b68a42e7fabb007c4386413baa6de",
            7429,
            444598947,
        ),
        (
            "95b4da2aec06b121d91552e20e3c688a3be63bfcba56a0e08e71fe05917ae5e4",
            7406,
            444598947,
        ),
        (
            "b3ac1f292e49c580d1c1e36d07e576f1d5a9f4e614dc3cbc35725005e426ec92",
            8322,
            444598947,
        ),
        (
            "d1beb623a92b7b3e6eac2f119bdeb5af76c172ebcf402c3e650a5098ccd6848c",
            7420,
            444598947,
        ),
        (
            "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
            7443,
            444598947,
        ),
    ),
    "Artistic-1.0-Perl": (
        (
            "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
            4851,
            2311020073,
        ),
        (
            "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
            4832,
            2311020073,
        ),
    ),
    "BSD-3-Clause": (
        (
            "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
            1145,
            426767243,
        ),
        (
            "82d90a11e1407529c72b5038f294ca0e1ee0df76bda47545bd80b1217ef6886a",
            1212,
            830918731,
        ),
    ),
    "CC0-1.0": (
        (
            "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
            5610,
            4291685013,
        ),
        (
            "99685effb4dd0706d61ff77ef0b45eff9a658ee6a71d48361e160e8b22c1d78b",
            5597,
            4291685013,
        ),
    ),
    "GFDL-1.2-only": (
        (
            "e59066109ea14ce23df85701238c656cd056247e9c93185f38da8390e0b9fae5",
            16191,
            782780113,
        ),
        (
            "eea11634a995def8d120723ef3120bc595efda1fc26a0c97d22406cddaee1830",
            15318,
            782780113,
        ),
        (
            "f247ea6d6414843c09da50627eee0871d36026d1c8a42788fcb2b2ab01418c9c",
            16333,
            782780113,
        ),
        (
            "fa60d97bf3e5c1c140895ffd7617e26d284e0afaf9318f43704734e1726363c8",
            15198,
            782780113,
        ),
    ),
    "GFDL-1.3-only": (
        (
            "425f61abe67402cf96c16733517cf6f1b54c5c0d1fbfb713fff015bdbd6a0554",
            18235,
            782780113,
        ),
        (
            "6e81684549eb8dee7f263acb6004f9671f483fdcceaa6486d226fbd2ce1c111f",
            17344,
            782780113,
        ),
        (
            "709adc98f198079eee3d47286125aa17ad0c8352759a2fc9ad97a1beebcda842",
            18359,
            782780113,
        ),
        (
            "d6f582a567e8917372a389281b159235895e234c27aeb1f3c363372a77a89e27",
            17242,
            782780113,
        ),
    ),
    "GPL-1.0-only": (
        (
            "1538bfc27440ef39aa6e4b00e005e0312b1dc6e4a2273cba1362b4eecfe5830a",
            7791,
            468445524,
        ),
        (
            "1957e30b9e5b42bca48eb3fb8ac0baaa10fc8ac16918e7bd37e6bbe74659d0d5",
            9762,
            468445524,
        ),
        (
            "5d05348aa110bb8d4d29ae35d06fb45ac3ba2242019b5530c69d2524bf65ab2f",
            7688,
            468445524,
        ),
        (
            "70955e58f4cb3190b08f2dcc9aade6720a65f5aec473faf3962992ca8e8fa87b",
            7814,
            468445524,
        ),
        (
            "73bc58215908267d4718ec1f1533e406e9820ead81a3f91bcb79d7197cff22fb",
            7711,
            468445524,
        ),
        (
            "ab8df6b9511e5f0675f10c9479cc1f5c28dfcce52cd740136f353c87381fc31b",
            9632,
            468445524,
        ),
    ),
    "GPL-2.0-only": (
        (
            "830c999b136854fd41207e056633dafb512b40ed988e161e570c09115b0f6bc9",
            14069,
            468445524,
        ),
        (
            "9e62d2c57b50f52b60b1e4eb16a4ad148fb409d5079834bb29acb8a50366fee1",
            14210,
            468445524,
        ),
        (
            "a5673e5a3f745764ef6a1c51ae81cf235b915208b70bd2554b03b2291aca43a4",
            11886,
            468445524,
        ),
        (
            "d45e44fab6c756d347936160aa42d6c4ccc96dd0e991d27bd381b61d0254b211",
            12000,
            468445524,
        ),
        (
            "dbce59ad057a284d5face8b50395d04f877d5d23e31560ed12baa66060145a59",
            11909,
            468445524,
        ),
        (
            "f106cf636afad32fcdd847345c7eba05e26ac66dc8bde4e856a5e117d95f6b8a",
            12023,
            468445524,
        ),
    ),
    "GPL-3.0-only": (
        (
            "3305b390c15aad8e6cf3bc9d9866f4ae3ae252814271be840a6fe6970c79c73d",
            27796,
            468445524,
        ),
        (
            "3dbd1fb3cbdab580a0e25f50ea1bbd6ee5b1de0b33602cb26462bd7342b7c14a",
            25663,
            468445524,
        ),
        (
            "4fbff4eff30b67c9563d52d67217c076487188a2718cfdd72f61c4d8a57636ba",
            25640,
            468445524,
        ),
        (
            "5378e65255b25f42f3fe0b105c32ec5c82520ef63b6eb25be61fbe04ba73e49a",
            25754,
            468445524,
        ),
        (
            "577557fa9956613c7c92faf7bd205ade7b91184a2df5e1b843ec00648a43bc00",
            27630,
            468445524,
        ),
        (
            "d20ec109a2cfe59bceec45c4243e1df03214c982f08903f36748f5c3837327af",
            25777,
            468445524,
        ),
    ),
    "LGPL-2.0-only": (
        (
            "16c232a23a3eb1e9eb7b7b32f59e4c3909b01dbda4f6937e0b01fd3291122ddd",
            18429,
            416506645,
        ),
        (
            "3536a03a4f82d3c94c13bfcb3a54ab9fa7fbed4f0cdf9c923f6d1cd67bf139f1",
            19994,
            416506645,
        ),
        (
            "59fe983497d45e4c2a8484c6d40482a020abdb372f94cdd0cccf6ac49439f524",
            18306,
            416506645,
        ),
        (
            "69a9d327460545dfb852f2b7f8008a458ffed44800e8b81b5d899ab0e53a7b62",
            18329,
            416506645,
        ),
        (
            "8141ce3455cb1266bcde633e1607c19b114dc80be29d91901901619b9fc8ca64",
            18452,
            416506645,
        ),
        (
            "d63d709793ece72ae57d9b6268cff0fcf6c998e18a2a77757fdb89dd590fc78f",
            19845,
            416506645,
        ),
    ),
    "LGPL-2.1-only": (
        (
            "0878b15e6c2390757ebba6abfa2349c21d8e17410961a55eecf72cc95e78a84b",
            19344,
            473987071,
        ),
        (
            "1870f0596e3df80c077dd3fd06b2a03126d5fc1c66c105a06087e82489aed453",
            19214,
            473987071,
        ),
        (
            "1d29205b4497c423f42d26b763670f3a7ebea3a429ab7958b12880bb957efb28",
            20728,
            473987071,
        ),
        (
            "744a9a8c080664f4465cdf49863802b0e27f5bd4564168900d3ccd94aca19882",
            19321,
            473987071,
        ),
        (
            "d8a72675d23fc44e6b1f558f4f4e60abeb3560df58bd5a475bea4dae04a5503e",
            20884,
            473987071,
        ),
        (
            "fa88af90952572d42629f6f0a5aeaeca9369269abcdbad83acddaa2c78ac10ed",
            19191,
            473987071,
        ),
    ),
    "LGPL-3.0-only": (
        (
            "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",
            5852,
            473987071,
        ),
        (
            "492b82ddc82a49b3cbdd582f892fb219b5f5cf9860b5b438db730e41b7b54695",
            5923,
            473987071,
        ),
    ),
    "MPL-1.1": (
        (
            "03ac0393b945f5b59ed4090227e797599ff144007f0993916d2d8dbfc538206b",
            18624,
            3649020144,
        ),
        (
            "162b625589288ccec3942b3f541f2cabe1f64667c07301623de27889446c9213",
            17433,
            3649020144,
        ),
        (
            "bc8c9b3acd20fb0f96ee31abb6bbca1cf1384ddc17f02bf59632d5ce77da42b9",
            18684,
            3649020144,
        ),
        (
            "cda4849e5efffafeca99e29780f1a80aac80498be1f71476f1b552029852bd65",
            17492,
            3649020144,
        ),
    ),
    "MPL-2.0": (
        (
            "084e417817f0945051f958ae8bb7407604bd04485506af73ca486e4faa5db1bb",
            11336,
            3649020144,
        ),
        (
            "0c932c7f85143158553f0ffbc61d7601a9fcb2a6ed31748d452e32dd21aa3947",
            11365,
            3649020144,
        ),
        (
            "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200",
            11919,
            3649020144,
        ),
        (
            "f39a2bb4c907d6b1cfd3274b049879434e361b709a30f5b2fca13e3b63b897f2",
            11888,
            3649020144,
        ),
    ),
}
